"""CLI entry point for ``python -m tallyhouse.llm`` and spark-submit."""

from tallyhouse.llm.cli import main

main()
