"""Entry point for ``python -m barloom`` and ``spark-submit``."""

import sys

from barloom.cli import main

sys.exit(main())
