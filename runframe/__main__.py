from runframe.cli import main

main()
