"""Entry point for ``python -m levybook`` and ``spark-submit``."""

from levybook.cli import main

if __name__ == "__main__":
    main()
