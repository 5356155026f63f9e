"""Star schema and load steps for shoes, releases, sales, posts and search interest."""
