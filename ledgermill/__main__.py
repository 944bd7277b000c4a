"""CLI entry point for ``python -m ledgermill`` and ``spark-submit``."""

from ledgermill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
