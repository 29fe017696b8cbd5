"""CLI entry point. Run ``python -m waitscope`` or pass this file to ``spark-submit``."""

import sys

from waitscope.cli import main

sys.exit(main())
