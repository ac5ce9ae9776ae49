"""Entry point for ``python -m watchdesk.llm`` and ``spark-submit``."""

from watchdesk.llm.cli import main

if __name__ == "__main__":
    main()
