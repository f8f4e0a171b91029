from bookloom.cli import main

main()
