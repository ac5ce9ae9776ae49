"""Entry point for ``python -m watchdesk`` and ``spark-submit``."""

from watchdesk.cli import main

if __name__ == "__main__":
    main()
