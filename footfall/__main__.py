"""Entry point for ``python -m footfall`` and ``spark-submit``."""

import sys

from footfall.cli import main

sys.exit(main())
