"""CLI entry point for ``python -m tapemill`` and ``spark-submit``."""

import sys

from tapemill.cli import main

sys.exit(main())
