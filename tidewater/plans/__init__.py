"""Multi-step jobs: manifest loads and the named jobs over a folder of tables."""
