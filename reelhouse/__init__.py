"""reelhouse: turn folders of messy film-catalogue CSV exports into analysis-ready tables on Spark."""
