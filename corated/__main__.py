from corated.cli import main

main()
