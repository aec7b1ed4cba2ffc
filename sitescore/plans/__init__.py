"""Multi-step jobs: join strategy, ordered scoring runs, merges and table checks."""
