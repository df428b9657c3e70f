"""Reports and jobs composed from the operators.

* ``reports``      - the six analysis reports, their variants and top-k cuts
* ``scorecards``   - batting and bowling cards, innings summaries, spells, partnerships
* ``seasons``      - season-level reports over deliveries joined to matches
* ``teams``        - standings, head-to-heads, toss and venue effects, name variants
* ``quality``      - repeats, orphans, quarantine and a data-quality summary
* ``analytics``    - sketches, regression, teammate components, classifier, Elo
* ``analysis_run`` - the whole SQL analysis job from CSV exports
* ``jobs``         - every report as a function of ``(spark, data_dir)``
"""
