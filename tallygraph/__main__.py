"""Entry point for ``python -m tallygraph``."""

from tallygraph.cli import main

main()
