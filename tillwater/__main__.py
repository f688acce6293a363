"""CLI entry point for ``python -m tillwater`` and ``spark-submit tillwater/__main__.py``."""

import sys

from tillwater.cli import main

sys.exit(main())
