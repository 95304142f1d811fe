"""Entry point for ``python -m wellwarden`` and ``spark-submit``."""

import sys

from wellwarden.cli import main

sys.exit(main())
