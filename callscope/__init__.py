"""callscope: call-centre analytics on Apache Spark.

Loads outbound-dialler exports into one labelled call table and computes the
campaign, agent, quality and streaming reports over it. Start with
``callscope.jobs``; the building blocks live in ``sources``, ``functions``,
``operators``, ``plans`` and ``streaming``.
"""
