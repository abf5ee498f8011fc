from gridmargin.cli import main

raise SystemExit(main())
