"""Entry point for ``python -m costloom`` and for ``spark-submit``."""

from costloom.cli import main

if __name__ == "__main__":
    main()
