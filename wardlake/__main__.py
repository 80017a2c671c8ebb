"""Entry point for ``python -m wardlake`` and ``spark-submit``."""

from wardlake.cli import main

if __name__ == "__main__":
    main()
