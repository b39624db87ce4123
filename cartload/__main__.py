"""Entry point for ``python -m cartload`` and ``spark-submit``."""

from cartload.cli import main

main()
