"""Load plans for each layer: sources to staging, staging to the star schema or Data Vault, and those to marts."""
