"""Command-line entry point for the corpus operators."""

from tidemark.llm.commands import main

if __name__ == "__main__":
    main()
