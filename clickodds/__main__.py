from clickodds.cli import main

raise SystemExit(main())
