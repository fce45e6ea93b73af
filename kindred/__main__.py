"""CLI entry point for ``python -m kindred``."""

from kindred.cli import main

main()
