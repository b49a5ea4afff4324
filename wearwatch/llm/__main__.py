"""CLI entry point for the corpus jobs: ``python -m wearwatch.llm <job> [arguments]``."""

from wearwatch.__main__ import main
from wearwatch.llm import jobs

if __name__ == "__main__":
    main(
        modules=[jobs],
        description="Clean, deduplicate, tokenize and pack a text corpus.",
    )
