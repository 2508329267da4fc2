from questlog.cli import main

main()
