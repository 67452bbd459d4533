"""Entry point for ``python -m feedpulse`` and ``spark-submit``."""

from feedpulse.cli import main

if __name__ == "__main__":
    main()
