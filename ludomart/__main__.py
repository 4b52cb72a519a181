"""CLI entry point for ``python -m ludomart`` and spark-submit."""

from ludomart.cli import main

if __name__ == "__main__":
    main()
