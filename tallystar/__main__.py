from tallystar.cli import main

main()
