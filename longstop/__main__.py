"""Entry point for ``python -m longstop``."""

from longstop.cli import main

main()
