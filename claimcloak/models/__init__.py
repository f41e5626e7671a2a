"""Models trained on claims to plan a release and to impute and validate its directory entries."""
