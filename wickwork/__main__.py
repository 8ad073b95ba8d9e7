from wickwork.cli import main

main()
