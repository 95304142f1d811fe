"""Entry point for ``python -m wellwarden.llm``."""

from wellwarden.llm.command import main

if __name__ == "__main__":
    main()
