"""Entry point for ``python -m solemart`` and ``spark-submit``."""

import sys

from solemart.cli import main

sys.exit(main())
