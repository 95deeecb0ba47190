from herdpool.cli import main

main()
