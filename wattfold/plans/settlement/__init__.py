"""The three monthly settlement reports, their intermediate steps and the jobs that publish them."""
