from docketlake.llm.cli import main

main()
