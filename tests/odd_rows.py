"""Edge-case rows for every archive table. All are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date, timedelta

from tests.builders import (
    utc_timestamp,
    document,
    exchange_line,
    isin,
    issuer_line,
    message,
    message_file,
    lei_response,
    terms_table,
)

EDGE_CASE_RATES = [
    None,
    "0",
    "-1",
    "1.234,56",
    "0,0000005",
    "0,0000004",
    "1e3",
    " 2,5 ",
    "12,",
    ",5",
    "1" * 13,
]
VALUES_NEEDING_QUOTES = ['a"b;c,d', '"', "\\"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2026-02-02",
    "2026-02-02 08:00",
    "2026-02-02T09:00:00+01:00",
    "2026-02-02T08:00:00.25Z",
    "2026",
]
INGEST_TIMES = [
    "2026-04-30T23:59:59.999999",
    "2026-05-01",
    "2026-07-01",
    "2026-08-29T12:00",
    "2026-09-01",
    "2027-01-02T13:00",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "issuer_feed": _build_edge_case_values()
        + _build_out_of_order_history(rng)
        + _build_chained_ex_dates(),
        "exchange_feed": [
            exchange_line("#1", ex_date="2026032"),
            exchange_line(
                "T1", event_code="010", source_file="exchange/_ü *[x]%2F+~!.csv.gz"
            ),
            exchange_line(
                "T2",
                gross_rate="1.50",
                currency="usd",
                source_file="../" + "long/" * 90,
            ),
            exchange_line("T3", event_code="20", ex_date="20260301"),
            exchange_line("T4", event_code="90", isin=isin(78)),
            exchange_line(None, isin=isin(77)),
        ],
        "depositary_files": _build_message_files(),
        "lei_responses": _build_responses(rng),
        "instrument_snapshots": _build_snapshots(rng),
        **_build_term_sheets(),
    }


def build_lossy_csv_rows() -> list[dict]:
    """Build issuer rows that change in a CSV round trip: empty strings become null and line breaks become spaces."""
    return [
        issuer_line("", currency=""),
        issuer_line("N1", isin=isin(1) + "\n", currency="EUR\n", gross_rate="1\r\n2"),
    ]


def _build_edge_case_values() -> list[dict]:
    dates = [
        "31/02/2026",
        "2/3/2026",
        " 02/03/2026",
        "02/03/20260",
        "07/03/2026",
        "04/03/2026",
        "02/03/1500",
    ]
    return [
        *(
            issuer_line(f"rate{i}", gross_rate=rate)
            for i, rate in enumerate(EDGE_CASE_RATES + VALUES_NEEDING_QUOTES)
        ),
        *(
            issuer_line(f"time{i}", received_ts=timestamp)
            for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
        ),
        *(
            issuer_line(f"date{i}", ex_date=raw_date)
            for i, raw_date in enumerate(dates)
        ),
        *(
            issuer_line("ä", isin=raw_isin)
            for raw_isin in (
                f" {isin(1).lower()} ",
                isin(1) + "\t",
                "ÜZ0000000010",
                None,
            )
        ),
        issuer_line("typo", isin=isin(2, wrong_by=1)),
        issuer_line(
            "coupon", event_code="INTEREST", ex_date="01/03/2026", pay_date="06/03/2026"
        ),
        dict.fromkeys(issuer_line(None))
        | {"source_file": "issuer/a.csv", "ingest_ts": utc_timestamp("2026-02-07")},
    ]


def _build_out_of_order_history(rng: random.Random) -> list[dict]:
    """Build many versions of a few records, with ties, duplicates, invalid values, event changes and out-of-order arrival."""
    return [
        issuer_line(
            rng.choice([None, " ", "hot", "hot", "hot", "hot", *"ABCDEFGHIJKL"]),
            isin=isin(rng.randint(1, 4)),
            gross_rate=rng.choice(["1,5", "1,50", "2", "0"]),
            currency=rng.choice(["EUR", "EUR", "USD", None]),
            pay_date=rng.choice(["05/03/2026", "06/03/2026"]),
            received_ts=rng.choice(EDGE_CASE_TIMESTAMPS),
            source_file=rng.choice(["issuer/a.csv", "issuer/b.csv"]),
            ingest_ts=utc_timestamp(rng.choice(INGEST_TIMES)),
        )
        for _ in range(160)
    ]


def _build_chained_ex_dates() -> list[dict]:
    """Build records with two versions whose ex-dates are consecutive Mondays, transitively linking 40 events."""
    mondays = [
        (date(2025, 1, 6) + timedelta(weeks=week)).strftime("%d/%m/%Y")
        for week in range(40)
    ]
    return [
        issuer_line(f"M{week}", isin=isin(50), ex_date=ex_date)
        for week in range(39)
        for ex_date in mondays[week : week + 2]
    ]


def _build_message_files() -> list[dict]:
    official_ref_messages = [
        message(
            f"O{i % 3}",
            isin(60),
            amount=f"EUR{i % 3 + 1},",
            extra=f":20C::COAF//X{i}\n",
        )
        for i in range(4)
    ]
    cancellation_messages = [
        message("C1", isin(61), extra=":23G:CANC\n"),
        message("C1", isin(61)),
        message("C2", isin(61)),
    ]
    return [
        message_file("empty"),
        message_file("blank", " \n\t\n-\n\n"),
        message_file(
            "windows",
            (message("W1", isin(62)) * 2).replace("\n", "\r\n"),
            loaded=INGEST_TIMES[2],
        ),
        message_file(
            "unsplit",
            message("U1", isin(63)).replace("\n-\n", "\n- \n"),
            message("U2")[:-3],
        ),
        message_file(
            "broken",
            message("", amount="eur1"),
            message("B1", ex_date="20261340", amount="EUR1,2,3"),
            "?",
        ),
        message_file(
            "official", *official_ref_messages, message("O9", isin(60), amount="EUR9,")
        ),
        message_file(
            "cancelled",
            *cancellation_messages,
            message("C3", isin(64), extra=":23G:NEWM\n:23G:CANC\n"),
        ),
    ]


def _build_responses(rng: random.Random) -> list[dict]:
    valid_body = lei_response(0, "", "LEI-A")["response_body"]
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        valid_body[:-1],
        valid_body + " trailing",
    ]
    malformed_bodies += ['{"data":{}}', '{"data":[1,null,{}]}', "{'data':[1]}"]
    responses = [
        lei_response(
            -i,
            isin(rng.randint(1, 4)),
            *rng.sample(["LEI-A", "LEI-B", 'LEI-"ü"'], rng.randint(0, 2)),
            fetched_ts=utc_timestamp(rng.choice(INGEST_TIMES)),
            http_status=rng.choice([200, 200, 503]),
        )
        for i in range(100, 150)
    ]
    return responses + [
        lei_response(-i, isin(60), response_body=body)
        for i, body in enumerate(malformed_bodies, start=1)
    ]


def _build_snapshots(rng: random.Random) -> list[dict]:
    snapshot_dates = [date(2025, 12, day) for day in (1, 2, 3, 4)] + [date(2026, 1, 2)]
    snapshot_rows = [
        {
            "isin": rng.choice(
                [isin(1), isin(2), isin(3).lower(), f" {isin(4)}", "", None]
            ),
            "instrument_name": rng.choice(["a", "B", None]),
            "currency": rng.choice(["EUR", "USD", None]),
            "snapshot_date": rng.choice(snapshot_dates),
        }
        for _ in range(40)
    ]
    return [
        *snapshot_rows,
        {"isin": None, "snapshot_date": date(2025, 12, 5)},
        {"isin": isin(5), "snapshot_date": snapshot_dates[1]},
    ]


def _build_term_sheets() -> dict[str, list[dict]]:
    def make_parse_row(
        file_name: str, *elements, truncate_at: int | None = None
    ) -> dict:
        body = json.dumps({"document": {"elements": elements}})[:truncate_at]
        return {
            "file_path": f"term_sheets/{file_name}",
            "ingest_ts": utc_timestamp("2026-02-02"),
            "response_json": body,
        }

    similar_label_html = "<TR><TH> <b>barrier</b> observation </TH></TR><tr></tr>"
    table = {
        "type": "table",
        "page_id": 0,
        "content": similar_label_html + terms_table(),
    }
    noisy_terms = {
        "isin": " " + isin(9),
        "issuer": "bank & CO",
        "sspa_code": "",
        "currency": "chf",
        "strike_pct": "  ",
    }
    boundary_terms = {
        "sspa_code": "12-99",
        "coupon_pct_pa": "-30",
        "strike_pct": "1.000,5",
        "barrier_pct": "0.00005",
    }
    text_content = "ISIN:\r\nISIN: x\r\n \r\nissuer : &amp;lt;a:<b>b</b>\r"
    html_content = f"<pre>Coupon: 1</pre><H1 id=a>Strike: 9</h1><p> </p>{terms_table()}<p>Barrier: 3"
    unpadded_terms = {"coupon_pct_pa": "1.005", "redemption_date": "1.3.2027"}
    return {
        "term_sheet_files": [
            document("ts1_empty.html", b""),
            document("ts1_latin.txt", "Issuer: Zürich".encode("latin-1")),
            document("_hidden/TS2_lines.txt", text_content, loaded=INGEST_TIMES[4]),
            document("ts3_nested.html", html_content),
        ],
        "term_sheet_parses": [
            make_parse_row(
                "ts4_full.pdf",
                {"type": "figure"},
                {"content": ""},
                table | {"page_id": 1},
                table,
            ),
            make_parse_row("ts5_cut.pdf", table, truncate_at=-1),
            make_parse_row("ts6_none.pdf"),
            make_parse_row(
                "ts7_shapes.pdf",
                {"page_id": "i", "content": "preface"},
                None,
                {"type": {}, "content": "😀"},
                table,
            ),
            make_parse_row(
                "ts8_stray.pdf", {"content": "before"}, "stray", {"content": "after"}
            ),
        ],
        "term_extractions": [
            {
                "file_path": "term_sheets/ts4_full.pdf",
                "terms": noisy_terms | unpadded_terms,
            },
            {"file_path": "term_sheets/ts5_cut.pdf", "terms": boundary_terms},
            {"file_path": "term_sheets/orphan.pdf", "terms": noisy_terms},
        ],
    }
