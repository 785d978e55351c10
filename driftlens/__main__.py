from driftlens.cli import main

main()
