"""CLI entry point for ``python -m assayline`` and ``spark-submit assayline/__main__.py``."""

import sys

from assayline.cli import main

if __name__ == "__main__":
    sys.exit(main())
