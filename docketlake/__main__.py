from docketlake.cli import main

main()
