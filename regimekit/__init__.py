"""regimekit: sentiment-regime trade analytics on Spark.

The library tags every trade fill with the day's fear/greed sentiment class
(its *regime*), keeps the fills that realized a profit or loss, and answers
four questions with DataFrame jobs that scale with the fill table:

* which regime pays best (``operators.regimes``),
* whether long or short exposure does better in each regime (``operators.regimes``),
* whether changes of regime matter (``operators.transitions``),
* what kinds of trader exist (``operators.wallets`` and ``operators.segments``).

``sources`` reads and writes the inputs and results, ``functions`` holds the
column expressions and scalable aggregates shared by the operators, ``plans``
composes operators into jobs that read a folder of tables, and ``streaming``
keeps results current while fills arrive.
"""

__version__ = "0.1.0"
