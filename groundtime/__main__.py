from groundtime.cli import main

main()
