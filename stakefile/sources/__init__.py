"""Sources for warehouse tables, SQL queries, directory trees, XML reports and ZIP packages."""
