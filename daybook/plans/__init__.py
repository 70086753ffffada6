"""Write-side jobs: import, link, summarize and publish over ``daybook.sources.tables.Tables``."""
