"""Entry point for ``python -m fundmood`` and ``spark-submit``."""

from fundmood.cli import main

if __name__ == "__main__":
    main()
