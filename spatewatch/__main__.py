"""Entry point for ``python -m spatewatch``."""

import sys

from spatewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
