"""Configuration of the document-layout model and the language model.

Specify a loader as ``package.module:function`` in the Spark config keys ``spark.assayline.layoutModel`` and
``spark.assayline.languageModel``. Append ``@`` and a version when the model behind a loader changes, to
invalidate its cached responses.

No trained model ships with the library. If a key is unset, a warning is logged and a rule-based fallback is used
so that the pipeline can be tried out. The fallbacks handle text files, but neither PDFs nor free-form prose.
Every response records the model that produced it.
"""

from __future__ import annotations

import html
import json
import logging
import pkgutil
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from assayline.operators.inference import Model, ModelLoader, NamedModel
from assayline.operators.terms import TERMS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

_LABELS = {term.extracted_as: term.label for term in TERMS}


def get_layout_model(spark: SparkSession) -> NamedModel:
    """Return the configured model mapping file bytes to ``{"document": {"elements": [{type, page_id, content}]}}``."""
    return _get_configured_model(
        spark, "spark.assayline.layoutModel", load_stand_in_layout
    )


def get_language_model(spark: SparkSession) -> NamedModel:
    """Return the configured model mapping a prompt to its response."""
    return _get_configured_model(
        spark, "spark.assayline.languageModel", load_stand_in_reader
    )


def _get_configured_model(
    spark: SparkSession, config_key: str, fallback_loader: ModelLoader
) -> NamedModel:
    if name := spark.conf.get(config_key, None):
        return NamedModel(name, pkgutil.resolve_name(name.partition("@")[0]))
    logger.warning(
        "%s is not set, so a rule-based stand-in answers instead of a model", config_key
    )
    return NamedModel("stand-in", fallback_loader)


def load_stand_in_layout() -> Model:
    """Return a fallback model that parses a text file's tables and remaining lines as the elements of one page."""

    def parse_layout(content: bytes) -> str:
        if content.startswith(b"%PDF"):
            raise ValueError(
                "reading a PDF needs a model in spark.assayline.layoutModel"
            )
        elements = []
        for position, part in enumerate(
            re.split(r"(?is)(<table\b.*?(?:</table>|\Z))", content.decode())
        ):
            element_type, texts = (
                ("table", [part])
                if position % 2
                else ("text", re.sub(r"<[^<>]*>", "", part).splitlines())
            )
            elements += [
                {"type": element_type, "page_id": 0, "content": text}
                for text in texts
                if text.strip()
            ]
        return json.dumps({"document": {"elements": elements}})

    return lambda files: [parse_layout(content) for content in files]


def load_stand_in_reader() -> Model:
    """Return a fallback model that extracts the value after each term's label in a table row or line."""

    def extract_terms(prompt: str) -> str:
        flattened = re.sub(
            r"(?i)</tr>", "\n", re.sub(r"(?i):?\t|</t[dh]>\s*<t[dh][^>]*>", ":", prompt)
        )
        plain_text = html.unescape(re.sub(r"<[^<>]*>", "", flattened))
        matches = {
            field: re.search(rf"(?im)^ *{label}[^:\n]*:(.*)", plain_text)
            for field, label in _LABELS.items()
        }
        return json.dumps(
            {field: match and match[1].strip() for field, match in matches.items()}
        )

    return lambda prompts: [extract_terms(prompt) for prompt in prompts]
