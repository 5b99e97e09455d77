from bidtrail.cli import main

main()
