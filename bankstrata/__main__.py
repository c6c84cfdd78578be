"""Entry point for `python -m bankstrata` and `spark-submit bankstrata/__main__.py`."""

import sys

from bankstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
