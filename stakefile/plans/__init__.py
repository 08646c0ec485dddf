"""End-to-end filing jobs that turn warehouse tables into XML files, ZIP packages and a manifest."""
