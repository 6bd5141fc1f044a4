from clickodds.llm.cli import main

raise SystemExit(main())
