"""End-to-end jobs that process their inputs and publish the results to an output folder."""
