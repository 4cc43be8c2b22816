"""Model plans: the engagement models and the pipeline that builds, checks and publishes them."""
