"""Generic, ledger-agnostic DataFrame operators."""
