"""Command-line interface: `python -m dockcast.llm JOB --data-dir DIR [--save NEW_DIR]`."""

from dockcast.cli import main
from dockcast.llm import queries

main(modules=[queries])
