"""Entry point for ``python -m daybook`` and ``spark-submit``."""

import sys

from daybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
