"""DataFrame-to-DataFrame building blocks of the tree learner and its reports."""
