"""The entry point for ``python -m arrbook`` and ``spark-submit``."""

from arrbook.cli import main

if __name__ == "__main__":
    main()
