"""Entry point for ``python -m meritatlas`` and for ``spark-submit``."""

from meritatlas.cli import main

if __name__ == "__main__":
    main()
