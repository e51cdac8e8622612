"""Entry point for ``python -m wordtide`` and ``spark-submit``."""

from wordtide.cli import main

raise SystemExit(main())
