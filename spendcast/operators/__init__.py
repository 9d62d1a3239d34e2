"""DataFrame-to-DataFrame steps of the forecast job."""
