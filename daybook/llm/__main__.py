"""Entry point for ``python -m daybook.llm`` and ``spark-submit``."""

import sys

from daybook.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
