"""CLI entry point for ``python -m loglake`` and spark-submit."""

from loglake.cli.main import main

if __name__ == "__main__":
    main()
