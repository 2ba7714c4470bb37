"""Entry point for `python -m dockcast` and `spark-submit`."""

from dockcast.cli import main

main()
