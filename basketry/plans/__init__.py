"""Reports and batch jobs: operators wired to tables in a data folder."""
